"""Small inputs built by the tests."""

# Twelve reviews of four cuisines in four batches; batch 2 is empty.  The
# overall mean is 3 reviews per cuisine.  Columns: batch, cuisine, label, points.
TWELVE = [
    (0, "Thai", "Positive", 8),
    (0, "Thai", "Positive", 6),
    (0, "Pizza", "Positive", 9),
    (1, "Thai", "Negative", 2),
    (1, "Pizza", "Negative", 4),
    (1, "Cafe", "Positive", 5),
    (1, "Cafe", "Positive", 4),
    (3, "Thai", "Neutral", 5),
    (3, "Pizza", "Negative", 7),
    (3, "Cafe", "positive", 9),
    (3, "Deli", "Positive", 10),
    (3, "Deli", "Positive", 10),
]
TWELVE_SCHEMA = "batch_no BIGINT, cuisine STRING, evaluation STRING, points BIGINT"

# Odd rows: null group, null and negative points, labels with other case or
# blanks, an empty-string group and a decomposed accent.
ODD = [
    (0, None, "Negative", 2),
    (0, None, "Positive", None),
    (0, "A", "Negative", -4),
    (0, "A", "Positive", 3),
    (0, "A", " Positive", 5),
    (0, "a", "NEGATIVE", 1),
    (0, "", "Positive", 1),
    (0, "Café", "Positive", 2),
    (0, "Café", None, 7),
    (0, "A", "Positive", 3),
]
