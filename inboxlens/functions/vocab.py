"""Value lists and weights of the campaign dataset.

The category lists and their percentage weights define the dataset's
distributions and are fixed.  The word lists further down only feed
placeholder text (company names, titles, cities, sentences, URLs) and are
this library's own.
"""

# Business sectors of prospects, drawn uniformly.
INDUSTRIES = [
    "Advertising", "Agriculture", "Automotive", "Banking", "Biotechnology",
    "Chemical", "Construction", "Consulting", "Consumer Goods", "Education",
]

# Departments of contacts, drawn uniformly.
DEPARTMENTS = [
    "Human Resources", "Finance", "Marketing", "Sales", "Operations", "Customer Service",
    "Information Technology", "Research and Development", "Product Management", "Legal",
]

# Acquisition source of contacts with percentage weights.
SOURCES = [("referral", 10), ("web", 60), ("market", 15), ("event", 15)]

# Primary reading device of contacts with percentage weights.
DEVICES = [
    ("Mobile", 10), ("Desktop", 30), ("Tablet", 10), ("Smart TV", 10),
    ("Gaming Console", 10), ("Laptop", 15), ("E-reader", 15),
]

# Call-to-action type of a campaign's clickable element with percentage weights.
CTAS = [("text", 10), ("link", 10), ("image", 10), ("video", 60), ("button", 10)]

# Compliance rule a complaint cites, with percentage weights.
COMPLAINT_TYPES = [("CAN-SPAM Act", 60), ("GDPR", 25), ("Other", 15)]

# Number of mail templates; templates are labelled "Template 0" to "Template 19".
N_TEMPLATES = 20

# Event types in funnel order.
EVENT_TYPES = ["sent", "delivered", "spam", "html_open", "optout_click", "click"]

# Funnel step probabilities: delivered, then spam, else opened, then opt-out, else click.
P_DELIVERED = 0.8
P_SPAM = 0.04
P_OPENED = 0.8
P_OPTOUT = 0.1
P_CLICK = 0.3

# --- placeholder word lists (own vocabulary) ---

NAME_STEMS = [
    "Alder", "Birch", "Cedar", "Delta", "Ember", "Fjord", "Granite", "Harbor", "Iris", "Juniper",
    "Kestrel", "Lumen", "Maple", "Nimbus", "Onyx", "Pioneer", "Quarry", "Ridge", "Summit", "Tidal",
    "Upland", "Vertex", "Willow", "Yarrow", "Zenith", "Beacon", "Cobalt", "Falcon", "Meadow", "Orbit",
]

NAME_SUFFIXES = ["Group", "Labs", "Systems", "Partners", "Holdings", "Works", "Industries", "Solutions"]

TITLE_LEVELS = ["Junior", "Senior", "Lead", "Principal", "Chief", "Associate", "Head of", "Staff"]

TITLE_ROLES = [
    "Analyst", "Engineer", "Accountant", "Designer", "Manager", "Consultant", "Recruiter",
    "Buyer", "Planner", "Counsel", "Architect", "Strategist", "Coordinator", "Specialist",
]

COUNTRY_CODES = [
    "US", "GB", "DE", "FR", "NL", "SE", "ES", "IT", "CA", "AU",
    "JP", "BR", "IN", "MX", "PL", "IE", "DK", "NO", "FI", "CH",
]

CITY_NAMES = [
    "Northbridge", "Eastvale", "Westford", "Southport", "Lakeside", "Hillcrest", "Riverton",
    "Oakmont", "Fairhaven", "Stonebrook", "Clearwater", "Brookfield", "Ashby", "Millbrook",
    "Pinecrest", "Redfield", "Silverton", "Greenwich", "Kingsley", "Marlow",
]

WORDS = [
    "growth", "value", "simple", "faster", "team", "results", "partner", "new", "offer", "smart",
    "plan", "secure", "cloud", "insight", "launch", "save", "better", "daily", "expert", "trusted",
    "modern", "platform", "service", "market", "quality", "bright", "future", "scale", "focus", "data",
    "success", "easy", "direct", "global", "local", "prime", "clear", "bold", "fresh", "ready",
]

URL_TLDS = ["com", "net", "org", "io", "biz", "info"]
