"""Lead-specific rule values used by the cleaning presets.

These are the values the lead data and its published models are built on. The
operators themselves take column names and mappings as parameters; this module
only holds the lead preset.
"""

# Identifier columns, as exported and as stored in the warehouse.
RAW_IDENTIFIERS = ["Prospect ID", "Lead Number"]
IDENTIFIERS = ["prospect_id", "lead_number"]

# Label column after name normalization.
LABEL = "converted"

# The fourteen Yes/No flag columns, in export order with their export headers.
RAW_FLAGS = [
    "Do Not Email",
    "Do Not Call",
    "Search",
    "Magazine",
    "Newspaper Article",
    "X Education Forums",
    "Newspaper",
    "Digital Advertisement",
    "Through Recommendations",
    "Receive More Updates About Our Courses",
    "Update me on Supply Chain Content",
    "Get updates on DM Content",
    "I agree to pay the amount through cheque",
    "A free copy of Mastering The Interview",
]

# Scheduled retraining encodes only the first nine flags and leaves the rest as text.
RETRAIN_FLAG_COUNT = 9

# The two ordinal index columns ("01.High" style labels).
RAW_ORDINAL_INDEXES = ["Asymmetrique Activity Index", "Asymmetrique Profile Index"]

# Ordinal prefixes and the rank each stands for; other numeric prefixes keep their value.
ORDINAL_PREFIX_RANKS = {"01": 3.0, "02": 2.0, "03": 1.0}

# Lead source spellings and channels merged into canonical sources.
LEAD_SOURCE_RECODES = {
    "google": "Google",
    "Pay per Click Ads": "Google",
    "Live Chat": "Olark Chat",
    "bing": "Organic Search",
}

# A lead source containing this text (any letter case) is a referral site.
BLOG_MARKER = "blog"
BLOG_TARGET = "Referral Sites"

# Number of lead sources kept by name; the rest become OTHER.
TOP_K_SOURCES = 8
OTHER = "Other"

# Activity values grouped into broader classes, applied to both activity columns.
ACTIVITY_COLUMNS = ["last_activity", "last_notable_activity"]
ACTIVITY_RECODES = {
    "Email Received": "SMS/Email Sent",
    "SMS Sent": "SMS/Email Sent",
    "Email Marked Spam": "Not interested in email",
    "Email Bounced": "Not interested in email",
    "Unsubscribed": "Not interested in email",
    "Resubscribed to emails": "Email Opened",
    "Visited Booth in Tradeshow": "Page Visited on Website",
    "View in browser link Clicked": "Page Visited on Website",
}

# Country placeholders that mean "unknown" and become NULL.
COUNTRY_SENTINELS = {"Unknown": None, "Asia/Pacific Region": None}

SPECIALIZATION_RECODES = {
    "E-COMMERCE": "E-commerce",
    "E-Business": "E-commerce",
    "Banking, Investment And Insurance": "Finance Management",
    "Media and Advertising": "Marketing Management",
    "Select": "Not Provided",
}

REFERRAL_CHANNEL_COLUMN = "how_did_you_hear_about_x_education"
REFERRAL_CHANNEL_RECODES = {"Select": "Not Provided", "SMS": "SMS/Email", "Email": "SMS/Email"}

MOTIVATION_COLUMN = "what_matters_most_to_you_in_choosing_a_course"
MOTIVATION_RECODES = {
    "Flexibility & Convenience": "Better Career Prospects",
    "Other": "Better Career Prospects",
}

LEAD_PROFILE_RECODES = {"Select": "Not Assigned"}
CITY_RECODES = {"Select": "Not Provided"}

# Text read as a missing value in landed CSV files (the pandas default list).
CSV_NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Columns shown for a scored upload when all are present.
DISPLAY_COLUMNS = ["Prospect_ID", "Lead_Number", "city", "country", "Prediction"]

# Score bands: probability at or above HIGH is High, at or above MEDIUM is Medium.
TIER_HIGH = 0.7
TIER_MEDIUM = 0.4

# Warehouse column order (normalized names); cleaned outputs follow it.
WAREHOUSE_COLUMNS = [
    "prospect_id", "lead_number", "lead_origin", "lead_source", "do_not_email", "do_not_call",
    "converted", "total_visits", "total_time_spent_on_website", "page_views_per_visit",
    "last_activity", "country", "specialization", "how_did_you_hear_about_x_education",
    "what_is_your_current_occupation", "what_matters_most_to_you_in_choosing_a_course",
    "search", "magazine", "newspaper_article", "x_education_forums", "newspaper",
    "digital_advertisement", "through_recommendations", "receive_more_updates_about_our_courses",
    "update_me_on_supply_chain_content", "get_updates_on_dm_content",
    "i_agree_to_pay_the_amount_through_cheque", "a_free_copy_of_mastering_the_interview",
    "lead_profile", "city", "asymmetrique_activity_index", "asymmetrique_profile_index",
    "asymmetrique_activity_score", "asymmetrique_profile_score", "last_notable_activity",
    "sales_notes", "created_at", "updated_at",
]

# Types of the numeric warehouse columns; created_at and updated_at are timestamps, the rest is text.
NUMERIC_TYPES = {
    "lead_number": "bigint", "converted": "bigint", "total_visits": "double",
    "total_time_spent_on_website": "bigint", "page_views_per_visit": "double",
    "asymmetrique_activity_score": "double", "asymmetrique_profile_score": "double",
}
