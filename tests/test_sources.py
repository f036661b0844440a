"""Loading tables of many files, and choosing current versions."""

import pytest

from sparkfit.sources.tables import DISTRICT_SCHEMA, SchemaMismatch, load_districts


@pytest.mark.parametrize("change", [lambda d: d.drop("MedInc"), lambda d: d.withColumn("MedInc", d.MedInc.cast("float"))])
@pytest.mark.parametrize("last", ["a", "z"])
def test_one_deficient_file_fails_the_load(spark, small, tmp_path, change, last):
    districts = spark.read.parquet(f"{small}/districts.parquet")
    path = tmp_path / "districts.parquet"
    path.mkdir()
    for name, part in (("m", districts), (last, change(districts))):
        part.toPandas().to_parquet(path / f"{name}.parquet", index=False)
    with pytest.raises(SchemaMismatch, match="MedInc"):
        load_districts(spark, str(tmp_path))


def test_files_may_order_columns_differently(spark, small, tmp_path):
    districts = spark.read.parquet(f"{small}/districts.parquet")
    path = str(tmp_path / "districts.parquet")
    districts.repartition(3).write.parquet(path)
    districts.select(*reversed(districts.columns)).write.mode("append").parquet(path)
    loaded = load_districts(spark, str(tmp_path))
    assert loaded.columns == DISTRICT_SCHEMA.names
    assert loaded.exceptAll(districts).count() == districts.count()
