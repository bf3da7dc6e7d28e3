"""Record schema and the data provider's file naming conventions."""

FEATURE_COUNT = 50

KEY_FIELDS = ("id", "era", "data_type")
RECORD_FIELDS = (*KEY_FIELDS, "features", "target")

# Line rejection causes, in the order they are checked.
TOO_FEW_FIELDS = "too_few_fields"
BAD_FEATURE = "bad_feature"
BAD_TARGET = "bad_target"
REJECTION_CAUSES = (TOO_FEW_FIELDS, BAD_FEATURE, BAD_TARGET)

RELEASE_FOLDER_PREFIX = "release_"
DATA_FILE_SUFFIX = "_data.csv"
EXAMPLE_FILE_PREFIX = "example"
HEADER_PREFIX = "id,era,data_type,"

WITHHELD_ERA = "eraX"
TRAINING_SPLIT = "train"
SCORED_SPLITS = ("validation", "test", "live")
