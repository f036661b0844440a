"""Jobs over stored backbone features: the labelled table, batching, the feature store and
training the multiclass head.

Every job takes the folder holding ``image_features`` (image_path,
extracted_at, backbone, features).  The class dictionary always comes from
the training split, so a class missing from another split cannot shift labels.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sparkfit.operators import classification, features, labels, positions
from sparkfit.operators.classification import Head
from sparkfit.operators.lookups import join_small
from sparkfit.sources.image_files import DEFAULT_ROOT
from sparkfit.sources.tables import load_image_features
from sparkfit.session import new_output_dir, run_id, write_table

DIM = features.FEATURE_DIM


def usable_features(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, dim: int = DIM) -> DataFrame:
    """Latest extraction per image_path when valid, with split and class_name."""
    return features.latest_usable(load_image_features(spark, tables_dir), dim, root)


def training_features(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Usable rows whose first folder is 'train'."""
    return usable_features(spark, tables_dir, root).where(F.col("split") == "train")


def feature_dictionary(usable: DataFrame) -> DataFrame:
    """Class dictionary from the training rows of a usable feature table."""
    return labels.class_index(usable.where((F.col("split") == "train") & F.col("class_name").isNotNull()))


def labelled_features(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT):
    """(table, dictionary): usable rows with split, class and label (NULL for unknown classes).

    The usable rows (newest valid vector per image) are written once to the
    checkpoint folder; the dictionary and the labelled table both read that
    copy, so the latest-version shuffle over the vectors runs only once.
    """
    usable = usable_features(spark, tables_dir, root).where(F.col("class_name").isNotNull())
    usable = write_table(usable, new_output_dir(spark, "usable_features"))
    index = write_table(feature_dictionary(usable), new_output_dir(spark, "class_dictionary"))
    table = labels.encode_labels(usable, index).select("image_path", "split", "class_name", "label", "features")
    return table, index


def labelled_feature_table(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                           output_dir: str | None = None) -> DataFrame:
    """Write and return the labelled feature table."""
    table, _ = labelled_features(spark, tables_dir, root)
    return write_table(table, output_dir or new_output_dir(spark, "labelled_features"))


def shuffle_epoch(spark: SparkSession, tables_dir: str, epochs: Sequence[int] = (1, 2, 3, 4, 5),
                  seed: int = 42, root: str = DEFAULT_ROOT) -> DataFrame:
    """(epoch, image_path, pos): a fresh seeded order of the training rows per epoch."""
    keys = training_features(spark, tables_dir, root).select("image_path")
    return positions.shuffle_epochs(keys, "image_path", epochs, seed).select("epoch", "image_path", "pos")


def _batched_in_path_order(spark, tables_dir, root, batch_size):
    train = training_features(spark, tables_dir, root).select("image_path", "class_name")
    return positions.assign_batches(positions.with_position(train, ["image_path"]), "pos", batch_size)


def assign_batches(spark: SparkSession, tables_dir: str, batch_size: int = 32, root: str = DEFAULT_ROOT) -> DataFrame:
    """(image_path, batch_id, slot): training rows in image_path order cut into batches."""
    return _batched_in_path_order(spark, tables_dir, root, batch_size).select("image_path", "batch_id", "slot")


def collate_batches(spark: SparkSession, tables_dir: str, batch_size: int = 32, root: str = DEFAULT_ROOT) -> DataFrame:
    """(batch_id, n, labels): each training batch with its labels in slot order."""
    batched = _batched_in_path_order(spark, tables_dir, root, batch_size)
    index = labels.class_index(batched)
    labelled = labels.encode_labels(batched, index)
    return positions.collate_batches(labelled, "label").select("batch_id", "n", "labels")


def feature_scaler(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """(dim, n, mean, scale) of each feature dimension over training rows."""
    return features.per_dimension_stats(training_features(spark, tables_dir, root))


def image_feature_store_upsert(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge the feature rows into the store at ``store_dir`` and return the new store.

    Each merge writes a new version folder with ``store`` and ``quarantine``,
    the invalid rows seen so far with a reason each.  Its number is appended to
    ``_commits`` only after both are written, so a failed run changes nothing,
    nothing is ever deleted, and a rerun with the same rows gives the same
    tables.
    """
    store_dir = store_dir or new_output_dir(spark, "feature_store")
    updates = load_image_features(spark, tables_dir)
    committed = _current_version(spark, store_dir)
    nxt, store, refused = 0, None, features.quarantine_rows(updates)
    if committed:
        nxt, before = committed[0] + 1, os.path.join(store_dir, committed[1])
        store = spark.read.parquet(os.path.join(before, "store"))
        refused = refused.unionByName(spark.read.parquet(os.path.join(before, "quarantine")))
    folder = f"v{nxt}_{run_id()}"
    out = write_table(features.merge_store(store, updates), os.path.join(store_dir, folder, "store"))
    write_table(refused.distinct(), os.path.join(store_dir, folder, "quarantine"))
    commit = spark.createDataFrame([(nxt, folder)], "version int, folder string")
    commit.coalesce(1).write.mode("append").json(os.path.join(store_dir, "_commits"))
    return out


def feature_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    """The invalid rows that the committed version of the store has refused."""
    return spark.read.parquet(os.path.join(store_dir, _current_version(spark, store_dir)[1], "quarantine"))


def _current_version(spark: SparkSession, store_dir: str):
    """(version, folder) of the newest committed store version, or None."""
    try:
        rows = spark.read.json(os.path.join(store_dir, "_commits")).orderBy(F.desc("version")).limit(1).collect()
    except AnalysisException:  # no committed version yet
        return None
    return (rows[0]["version"], rows[0]["folder"]) if rows else None


# ---------------------------------------------------------------- training

def head_training_data(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT):
    """(train, valid, dictionary): labelled training rows and valid rows of known classes.

    The usable rows are written once, so the dictionary, the epoch orders,
    training and validation all read them instead of repeating the
    latest-version shuffle over the feature vectors.
    """
    table, index = labelled_features(spark, tables_dir, root)
    train = table.where(F.col("split") == "train")
    valid = table.where((F.col("split") == "valid") & F.col("label").isNotNull())
    return train, valid, index


def fit_softmax(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, **kw) -> DataFrame:
    """(label, class_name, weights, bias) of the head trained by mini-batch Adam."""
    train, _, index = head_training_data(spark, tables_dir, root)
    index = write_table(index, new_output_dir(spark, "class_dictionary"))
    k = index.count()
    fit = classification.fit_softmax(train, "image_path", k, DIM, **kw)
    return classification.head_table(spark, fit.head, index)


def fit_softmax_lbfgs(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, max_iter: int = 100) -> DataFrame:
    """(label, class_name, weights, bias) of the head fitted by full-batch L-BFGS."""
    train, _, index = head_training_data(spark, tables_dir, root)
    index = write_table(index, new_output_dir(spark, "class_dictionary"))
    head = classification.fit_softmax_lbfgs(train, index.count(), max_iter=max_iter)
    return classification.head_table(spark, head, index)


def loss_history(valid: DataFrame, heads: Sequence[Head], train_losses: Sequence[float]) -> DataFrame:
    """(epoch, train_loss, val_loss, n_valid): validation loss of each end-of-epoch head in one pass."""
    spark = valid.sparkSession
    per_head = classification.losses_per_head(valid, heads)
    recorded = spark.createDataFrame([(i, i + 1, float(t)) for i, t in enumerate(train_losses)],
                                     "head int, epoch int, train_loss double")
    return (recorded.join(per_head, "head", "left")
                    .select("epoch", "train_loss", F.col("loss").alias("val_loss"),
                            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_valid")))


def train_head(train: DataFrame, valid: DataFrame, index: DataFrame, dim: int, out: str, **kw) -> DataFrame:
    """Train a head on labelled rows and write dictionary, head and loss history under ``out``."""
    spark = train.sparkSession
    index = write_table(index, os.path.join(out, "class_dictionary"))
    k = index.count()
    fit = classification.fit_softmax(train, "image_path", k, dim, **kw)
    write_table(classification.head_table(spark, fit.head, index), os.path.join(out, "head"))
    history = loss_history(valid, fit.snapshots, fit.epoch_losses)
    history = history.withColumn("val_loss", F.when(F.col("n_valid") > 0, F.col("val_loss")))
    return write_table(history.select("epoch", "train_loss", "val_loss"), os.path.join(out, "loss_history"))


def card_head_training(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                       output_dir: str | None = None, **kw) -> DataFrame:
    """Whole job on stored features: dictionary, head trained five epochs, loss history per epoch."""
    train, valid, index = head_training_data(spark, tables_dir, root)
    return train_head(train, valid, index, DIM, output_dir or new_output_dir(spark, "card_head_training"), **kw)


def head_accuracy(table: DataFrame, head: Head) -> DataFrame:
    """(split, n, n_correct, accuracy): top-1 accuracy of a head on labelled rows per split."""
    scored = classification.predict_logits(table.select("split", "label", "features"), head)
    predicted = (F.array_position("logits", F.array_max("logits")) - 1).cast("int")
    return (scored.select("split", (predicted == F.col("label")).cast("int").alias("hit"))
                  .groupBy("split")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("hit").cast("long").alias("n_correct"))
                  .withColumn("accuracy", F.col("n_correct") / F.col("n")))


def card_head_accuracy(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT, max_iter: int = 100) -> DataFrame:
    """Train the head by full-batch L-BFGS on stored features, then report its top-1 accuracy
    on every split (rows of classes outside the training dictionary are left out)."""
    table, index = labelled_features(spark, tables_dir, root)
    train = table.where(F.col("split") == "train")
    head = classification.fit_softmax_lbfgs(train, index.count(), max_iter=max_iter)
    return head_accuracy(table.where(F.col("label").isNotNull()), head)


def card_test_confusion(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                        output_dir: str | None = None, **kw) -> DataFrame:
    """Train the head by mini-batch Adam, then count which cards it takes for which on the test images.

    Writes ``head``, ``predictions`` (image_path, class_name, predicted_class),
    ``class_scores`` (precision and recall per class, NULL without a prediction
    or a test image) and ``confusion``, which is returned: n and its share of
    the class's test images for every pair that occurs.
    """
    out = output_dir or new_output_dir(spark, "card_test_confusion")
    table, index = labelled_features(spark, tables_dir, root)
    fit = classification.fit_softmax(table.where(F.col("split") == "train"), "image_path", index.count(), DIM, **kw)
    write_table(classification.head_table(spark, fit.head, index), os.path.join(out, "head"))
    test = table.where((F.col("split") == "test") & F.col("label").isNotNull())
    scored = classification.predict_logits(test.select("image_path", "class_name", "features"), fit.head)
    predicted = (F.array_position("logits", F.array_max("logits")) - 1).cast("int")  # ties go to the first class
    names = index.select("label", F.col("class_name").alias("predicted_class"))
    predictions = join_small(scored.select("image_path", "class_name", predicted.alias("label")), names, "label")
    predictions = write_table(predictions.drop("label"), os.path.join(out, "predictions"))

    pairs = predictions.groupBy("class_name", "predicted_class").agg(F.count(F.lit(1)).alias("n"))
    of_class = pairs.groupBy("class_name").agg(F.sum("n").alias("_in_class"))
    confusion = write_table(pairs.join(of_class, "class_name").select(
        "class_name", "predicted_class", "n", (F.col("n") / F.col("_in_class")).alias("share")), os.path.join(out, "confusion"))
    hits = confusion.where("class_name = predicted_class").select("class_name", F.col("n").alias("hits"))
    guesses = confusion.groupBy(F.col("predicted_class").alias("class_name")).agg(F.sum("n").alias("n_predicted"))
    scores = (index.select("class_name").join(of_class, "class_name", "left").join(guesses, "class_name", "left")
              .join(hits, "class_name", "left").fillna(0, ["hits"]))
    write_table(scores.select("class_name", (F.col("hits") / F.col("n_predicted")).alias("precision"),
                              (F.col("hits") / F.col("_in_class")).alias("recall")), os.path.join(out, "class_scores"))
    return confusion


# ---------------------------------------------------------------- scoring with a given head

def rows_for_dictionary(spark: SparkSession, tables_dir: str, index: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Usable rows whose class is in the given dictionary, with its label."""
    usable = usable_features(spark, tables_dir, root).where(F.col("class_name").isNotNull())
    return join_small(usable, index.select("class_name", "label"), "class_name")


def predict_logits_for_head(spark: SparkSession, tables_dir: str, head: Head, root: str = DEFAULT_ROOT) -> DataFrame:
    """(image_path, logits) for every usable stored vector under a given head."""
    usable = usable_features(spark, tables_dir, root).select("image_path", "features")
    return classification.predict_logits(usable, head)


def cross_entropy_for_head(spark: SparkSession, tables_dir: str, head: Head, index: DataFrame,
                           root: str = DEFAULT_ROOT) -> DataFrame:
    """(split, n, loss): mean cross-entropy of a given head on each split."""
    rows = rows_for_dictionary(spark, tables_dir, index, root).select("split", "label", "features")
    return classification.cross_entropy(rows, head, by=["split"]).select("split", "n", "loss")


def epoch_loss_for_head(spark: SparkSession, tables_dir: str, head: Head, index: DataFrame,
                        batch_size: int = 32, root: str = DEFAULT_ROOT) -> DataFrame:
    """(n, n_batches, loss): size-weighted mean of batch losses over training rows in
    image_path order, cut into batches of ``batch_size``."""
    rows = rows_for_dictionary(spark, tables_dir, index, root).where(F.col("split") == "train")
    # Losses first: only paths and losses are sorted into batches, not the vectors.
    per_row = classification.row_losses(rows.select("image_path", "label", "features"), [head])
    per_row = per_row.select("image_path", F.col("losses")[0].alias("loss"))
    batched = positions.assign_batches(positions.with_position(per_row, ["image_path"]), "pos", batch_size)
    batches = batched.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.avg("loss").alias("loss"))
    return classification.epoch_loss(batches).select("n", "n_batches", "loss")


def loss_history_for_heads(spark: SparkSession, tables_dir: str, heads: Sequence[Head], train_losses: Sequence[float],
                           index: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """(epoch, train_loss, val_loss, n_valid) for given end-of-epoch heads and recorded training losses."""
    valid = rows_for_dictionary(spark, tables_dir, index, root).where(F.col("split") == "valid")
    return loss_history(valid.select("label", "features"), heads, train_losses)


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

USABLE_FEATURES_CTE = """
latest AS (
  SELECT image_path, features FROM (
    SELECT *, row_number() OVER (PARTITION BY image_path ORDER BY extracted_at DESC) AS r FROM image_features
  ) WHERE r = 1
),
usable AS (
  SELECT image_path, features, parts[1] AS split, parts[2] AS class_name
  FROM (SELECT *, string_split(substr(image_path, 13), '/') AS parts FROM latest
        WHERE starts_with(image_path, '/data/cards/')
          AND features IS NOT NULL AND len(features) = 1280
          AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x))))
  WHERE len(parts) >= 2
),
train AS (SELECT * FROM usable WHERE split = 'train')"""

LABELLED_FEATURE_TABLE_SQL = "WITH" + USABLE_FEATURES_CTE + """,
labelled AS (SELECT * FROM usable WHERE len(string_split(substr(image_path, 13), '/')) >= 3),
dict AS (
  SELECT CAST(row_number() OVER (ORDER BY class_name) - 1 AS INTEGER) AS label, class_name
  FROM (SELECT DISTINCT class_name FROM labelled WHERE split = 'train')
)
SELECT image_path, split, labelled.class_name, label, features FROM labelled LEFT JOIN dict USING (class_name)
"""

ASSIGN_BATCHES_SQL = "WITH" + USABLE_FEATURES_CTE + """
SELECT image_path, CAST(pos // 32 AS BIGINT) AS batch_id, CAST(pos % 32 AS INTEGER) AS slot
FROM (SELECT image_path, row_number() OVER (ORDER BY image_path) - 1 AS pos FROM train)
"""

COLLATE_BATCHES_SQL = "WITH" + USABLE_FEATURES_CTE + """,
dict AS (
  SELECT CAST(row_number() OVER (ORDER BY class_name) - 1 AS INTEGER) AS label, class_name
  FROM (SELECT DISTINCT class_name FROM train)
),
pos AS (SELECT image_path, class_name, row_number() OVER (ORDER BY image_path) - 1 AS pos FROM train)
SELECT CAST(pos // 32 AS BIGINT) AS batch_id, CAST(count(*) AS INTEGER) AS n,
       list(label ORDER BY pos) AS labels
FROM pos JOIN dict USING (class_name) GROUP BY pos // 32
"""

FEATURE_SCALER_SQL = "WITH" + USABLE_FEATURES_CTE + """,
x AS (SELECT unnest(generate_series(0, 1279)) AS dim, unnest(features) AS v FROM train)
SELECT CAST(dim AS INTEGER) AS dim, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean,
       CASE WHEN coalesce(stddev_pop(v), 0) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM x GROUP BY dim
"""

IMAGE_FEATURE_STORE_UPSERT_SQL = """
SELECT image_path, extracted_at, backbone, features FROM (
  SELECT *, row_number() OVER (PARTITION BY image_path ORDER BY extracted_at DESC) AS r
  FROM image_features
  WHERE features IS NOT NULL AND len(features) = 1280
    AND list_bool_and(list_transform(features, lambda x: x IS NOT NULL AND isfinite(x)))
) WHERE r = 1
"""
