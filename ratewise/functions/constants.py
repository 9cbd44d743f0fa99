"""Fixed vocabularies of the business-review domain.

These lists define the attribute model of a business profile: which attribute
keys are True/False flags, which are categorical levels, which are grouped
literals, and the regional cuisine names used as cluster labels.
"""

# The twelve True/False attribute flags of a business profile, alphabetical.
FLAGS = [
    "BikeParking",
    "BusinessAcceptsCreditCards",
    "Caters",
    "GoodForKids",
    "HasTV",
    "OutdoorSeating",
    "RestaurantsDelivery",
    "RestaurantsGoodForGroups",
    "RestaurantsReservations",
    "RestaurantsTableService",
    "RestaurantsTakeOut",
    "WheelchairAccessible",
]

# The five categorical attributes of the compact feature table, alphabetical.
CATEGORICALS = ["Alcohol", "NoiseLevel", "RestaurantsAttire", "RestaurantsPriceRange2", "WiFi"]

# The string-valued categoricals (the price tier is an integer).
STRING_LEVELS = ["Alcohol", "NoiseLevel", "RestaurantsAttire", "WiFi"]

# All 17 attributes a profile carries, alphabetical: the advice step's vocabulary.
ADVICE_ATTRIBUTES = sorted(FLAGS + CATEGORICALS)

# One-hot levels per categorical, in output column order, and the column
# suffix each level gets ("casual" becomes "casual_attire").
ONEHOT_LEVELS = [
    ("Alcohol", [("beer_and_wine", "beer_and_wine"), ("full_bar", "full_bar"), ("none", "none")]),
    ("NoiseLevel", [("average", "average"), ("loud", "loud"), ("quiet", "quiet"), ("very_loud", "very_loud")]),
    ("RestaurantsAttire", [("casual", "casual_attire"), ("dressy", "dressy"), ("formal", "formal")]),
    ("WiFi", [("free", "free"), ("no", "no"), ("paid", "paid")]),
]

# Price tiers 1..4 become columns price_1..price_4.
PRICE_LEVELS = ["1", "2", "3", "4"]

# Keys of the grouped attribute literals, in one-hot output column order.
GROUP_KEYS = [
    ("Ambience", ["romantic", "intimate", "classy", "hipster", "divey", "touristy", "trendy", "upscale", "casual"]),
    ("GoodForMeal", ["dessert", "latenight", "lunch", "dinner", "brunch", "breakfast"]),
    ("BusinessParking", ["garage", "street", "validated", "lot", "valet"]),
]

# Bit order (lowest bit first) of the packed attribute codes used by k-modes.
PACK_BITS = [
    ("RestaurantsPriceRange2", "level", ["1", "2", "3", "4"]),
    ("NoiseLevel", "level", ["average", "loud", "quiet", "very_loud"]),
    ("Alcohol", "level", ["beer_and_wine", "full_bar", "none"]),
    ("RestaurantsAttire", "level", ["casual", "dressy", "formal"]),
    ("WiFi", "level", ["no", "free", "paid"]),
    ("Ambience", "group", ["romantic", "classy", "hipster", "intimate", "divey", "touristy", "trendy", "upscale", "casual"]),
    ("GoodForMeal", "group", ["dessert", "latenight", "lunch", "dinner", "breakfast", "brunch"]),
    ("BusinessParking", "group", ["garage", "street", "lot", "valet", "validated"]),
]

# The 32 regional cuisine names; a name's position is its cluster label.
# "Brazillian" is spelled as the source vocabulary spells it.
REGIONS = [
    "African", "American (New)", "American (Traditional)", "Asian Fusion", "Brazillian",
    "British", "Canadian (New)", "Caribbean", "Chinese", "Filipino", "French", "German",
    "Greek", "Hawaiian", "Indian", "Irish", "Italian", "Japanese", "Korean", "Latin American",
    "Lebanese", "Mediterranean", "Middle Eastern", "Pakistani", "Persian/Iranian", "Peruvian",
    "Portuguese", "Spanish", "Taiwanese", "Thai", "Turkish", "Vietnamese",
]

# Keyword rule for restaurant-like businesses (case-insensitive substrings).
CATEGORY_KEYWORDS = ["Food", "Restaurant", "Bar"]
NAME_KEYWORDS = ["Restaurant", "Cuisine"]

# Attribute-key prefixes that mark a business as carrying restaurant attributes.
ATTRIBUTE_PREFIXES = ["Restaurant", "Alcohol"]

# Generic head categories left out of learned clustering.
NON_CLUSTER_CATEGORIES = ["Food", "Restaurants"]

# Headline categories counted by the category profile, with their column names.
HEADLINE_CATEGORIES = [
    ("shopping", "Shopping"),
    ("beauty_spas", "Beauty & Spas"),
    ("nightlife", "Nightlife"),
    ("bars", "Bars"),
    ("coffee_tea", "Coffee & Tea"),
]

# Right-closed elevation bin edges (metres) of the clustering experiments.
ELEVATION_EDGES = [-50.0, 250.0, 500.0, 750.0, 1000.0, 1250.0, 3000.0]

# Rating histogram edges on the 1..10 scale, right-closed bins.
RATING_EDGES = [0.0, 2.0, 4.0, 6.0, 8.0, 10.0]
