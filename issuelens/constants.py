"""Domain constants shared by the jobs; every one can be overridden by a parameter."""

from __future__ import annotations

# Resolution classes: inclusive upper bound of days for classes 1-4; anything
# above the last bound, and any negative duration, is class 5.
CLASS_UPPER_DAYS = (0, 2, 5, 8)

# Display labels of the five resolution classes, and the label of any other value.
CLASS_LABELS = {
    1: "0 jour (Très rapide)",
    2: "1-2 jours (Rapide)",
    3: "3-5 jours (Moyenne)",
    4: "6-8 jours (Lente)",
    5: "9+ jours (Très lente)",
}
UNKNOWN_LABEL = "Inconnu"
CLASSES = (1, 2, 3, 4, 5)

# Languages encoded as indicator features, in feature order (exact, case-sensitive match).
MODEL_LANGUAGES = ("Python", "Java", "JavaScript", "C++", "Ruby", "Go", "PHP", "Other")

# Landing zone layout: topic folder and the year whose files ingest picks up.
LANDING_TOPIC_PREFIX = "topics/issue_feed/"
LANDING_YEAR = 2025
LANDING_SUFFIX = ".json"

# Text model defaults.
VOCAB_SIZE = 5000
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"
SPLIT_SEED = 42
TEST_FRACTION = 0.2
REG_C = 1.0
MAX_ITER = 1000
TOLERANCE = 1e-6

# Profiling defaults.
HISTOGRAM_BINS = 20
WHISKER_IQR = 1.5
SEARCH_PAGE_LIMIT = 10
TOP_REPOS = 1000
