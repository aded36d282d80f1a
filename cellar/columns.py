"""Column names shared by every job."""

# The 11 features in the order of the model's feature vector (and of
# model_weights.coefficients).
FEATURES = [
    "alcohol",
    "sulphates",
    "ph",
    "density",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "chlorides",
    "residual_sugar",
    "citric_acid",
    "volatile_acidity",
    "fixed_acidity",
]

# The same 11 measurements in the order a laboratory sheet lists them.
LAB_SHEET_ORDER = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
]

# Laboratory header names with spaces, and the names the jobs use instead.
# The panel score "quality" becomes the classifier label.
SHEET_HEADER_RENAMES = {
    "fixed acidity": "fixed_acidity",
    "volatile acidity": "volatile_acidity",
    "citric acid": "citric_acid",
    "residual sugar": "residual_sugar",
    "free sulfur dioxide": "free_sulfur_dioxide",
    "total sulfur dioxide": "total_sulfur_dioxide",
    "quality": "label",
}

# Quality scores a tasting panel can give; anything else is not a label.
MIN_QUALITY = 0
MAX_QUALITY = 10

# Classes of a published model (model_weights.class_label).
MODEL_CLASSES = 10

# Order of "current row" per sample: latest ingest, then largest batch.
CURRENT_ROW_ORDER = ["ingested_at", "batch_id"]

# When deliveries of a sample still tie on CURRENT_ROW_ORDER, the row that
# is largest in these columns (in this order, a null below any value) wins,
# so every job picks the same current row for a sample.
CURRENT_ROW_TIE_BREAK = [
    "winery_id",
    "wine_type",
    "vintage",
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
    "quality",
    "split",
    "measured_at",
]
