"""Batch jobs against the DuckDB reference SQL kept beside them, on the small and the odd tables.

Rows are compared as multisets after rounding doubles to 6 decimals; the
column names and their order must be equal.
"""

import datetime
import math
import os

import duckdb
import numpy as np
import pytest

from sparkfit.operators import profiling, scaling
from sparkfit.plans import cards, features, tabular

TABLES = ["districts", "image_files", "image_features"]

CASES = {
    "load_districts": (tabular.load_districts_job, tabular.LOAD_DISTRICTS_SQL),
    "first_rows": (tabular.first_rows, tabular.FIRST_ROWS_SQL),
    "table_shape": (tabular.table_shape, tabular.TABLE_SHAPE_SQL),
    "rows_at_positions": (tabular.rows_at_positions, tabular.ROWS_AT_POSITIONS_SQL),
    "districts_profile": (tabular.districts_profile, profiling.DISTRICTS_PROFILE_SQL),
    "districts_validation": (tabular.districts_validation, profiling.DISTRICTS_VALIDATION_SQL),
    "districts_dedup": (tabular.districts_dedup, tabular.DISTRICTS_DEDUP_SQL),
    "districts_outliers": (tabular.districts_outliers, tabular.DISTRICTS_OUTLIERS_SQL),
    "correlation_matrix": (tabular.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    "feature_target_correlation": (tabular.feature_target_correlation, profiling.FEATURE_TARGET_CORRELATION_SQL),
    "features_and_target": (tabular.features_and_target, tabular.FEATURES_AND_TARGET_SQL),
    "to_float32": (tabular.to_float32, tabular.TO_FLOAT32_SQL),
    "fit_scaler": (tabular.fit_scaler, scaling.FIT_SCALER_SQL),
    "standardize": (tabular.standardize, tabular.STANDARDIZE_SQL),
    "unstandardize": (tabular.unstandardize, tabular.UNSTANDARDIZE_SQL),
    "train_test_split": (tabular.train_test_split, tabular.TRAIN_TEST_SPLIT_SQL),
    "class_index": (cards.class_index, cards.CLASS_INDEX_SQL),
    "encode_labels": (cards.encode_labels, cards.ENCODE_LABELS_SQL),
    "decode_labels": (cards.decode_labels, cards.DECODE_LABELS_SQL),
    "read_image_folder": (cards.read_image_folder, cards.READ_IMAGE_FOLDER_SQL),
    "read_image_splits": (cards.read_image_splits, cards.READ_IMAGE_SPLITS_SQL),
    "image_split_class_counts": (cards.image_split_class_counts, cards.IMAGE_SPLIT_CLASS_COUNTS_SQL),
    "image_latest_versions": (cards.image_latest_versions, cards.IMAGE_LATEST_VERSIONS_SQL),
    "image_rows_at_positions": (cards.image_rows_at_positions, cards.IMAGE_ROWS_AT_POSITIONS_SQL),
    "feature_coverage": (cards.feature_coverage, cards.FEATURE_COVERAGE_SQL),
    "labelled_feature_table": (features.labelled_feature_table, features.LABELLED_FEATURE_TABLE_SQL),
    "feature_scaler": (features.feature_scaler, features.FEATURE_SCALER_SQL),
    "assign_batches": (features.assign_batches, features.ASSIGN_BATCHES_SQL),
    "collate_batches": (features.collate_batches, features.COLLATE_BATCHES_SQL),
    "image_feature_store_upsert": (features.image_feature_store_upsert, features.IMAGE_FEATURE_STORE_UPSERT_SQL),
}


def norm(v):
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return "nan"
        return v if math.isinf(v) else round(v, 6) + 0.0
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def rows_of(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duckdb_result(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], rel.fetchall()


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_its_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    df = job(spark, folder)
    cols, expected = duckdb_result(folder, sql)
    assert df.columns == cols
    got, want = rows_of(df.collect()), rows_of(expected)
    assert len(got) == len(want)
    assert got == want
