"""Rows of the sample table for tests."""

import datetime as dt

from cellar.columns import FEATURES
from cellar.sources.tables import WINE_SAMPLES_SCHEMA


def wine_sample(sample_id, split, alcohol, quality=5, batch_id=1, **other):
    """A delivered sample; all measurements but alcohol are 1 unless given."""
    values = dict.fromkeys(FEATURES, 1.0) | {"free_sulfur_dioxide": 1, "total_sulfur_dioxide": 1}
    values |= {"sample_id": sample_id, "split": split, "alcohol": alcohol, "quality": quality, "batch_id": batch_id}
    values |= {"ingested_at": dt.datetime(2024, 1, 1), "measured_at": dt.datetime(2024, 1, 1)}
    return tuple((values | other).get(f.name) for f in WINE_SAMPLES_SCHEMA)
