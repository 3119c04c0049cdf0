"""Intermediate tables in the shared folder."""

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from ordersmith.session import materialize, scratch, text_batches


def test_scratch_deletes_only_what_was_stored_inside(spark):
    outside = materialize(spark.range(3).toDF("n"), "kept")
    with scratch(spark):
        inside = materialize(outside, "dropped")
        path = inside.inputFiles()[0].rsplit("/", 1)[0]
        assert inside.count() == 3
    assert outside.count() == 3
    with pytest.raises(AnalysisException):
        spark.read.parquet(path)


def test_python_gets_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    rows, name = spark.range(0, 2500, 1, 1), "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    with text_batches(spark):
        found = [r.n for r in rows.mapInArrow(sizes, "n long").collect()]
    assert sum(found) == 2500 and max(found) <= 1000
    assert spark.conf.get(name) == before
