"""Helpers for running NumPy and Arrow code in Spark tasks on bounded-size batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import skylag
from skylag.llm.arrays import spans
from skylag.plans.workspace import new_scratch_path
from skylag.sources.filesystem import Folder

Columns = Mapping[str, Any]

SLICE_BYTES = 4 << 20

_contexts_with_library = weakref.WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to lists or arrays."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)
        _release_free_memory()

    return df.mapInArrow(run, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.StringArray], Columns],
    added_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the ``added_schema`` columns that ``func`` derives from it."""
    passthrough_cols = [name for name in df.columns if name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_text_slices(batches, slice_bytes):
            yield {name: chunk[name] for name in passthrough_cols} | dict(
                func(chunk["text"])
            )

    return map_batches(
        df, run, f"{df.select(*passthrough_cols).schema.toDDL()}, {added_schema}"
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.StringArray], Any], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on slices of texts and expects one value per text."""
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def run(texts: pa.Array) -> pa.Array:
        chunks = iter_text_slices([pa.record_batch({"text": texts})])
        results = [pa.array(func(chunk["text"]), arrow_type) for chunk in chunks]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return run


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices holding about ``slice_bytes`` of text each, without splitting any text."""
    for batch in batches:
        _release_free_memory()
        for start, end in spans(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch.slice(start, end - start)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors as a zip archive in the shared scratch directory.

    Does nothing if the package was itself imported from an archive, as with ``--py-files``.
    """
    context = spark.sparkContext
    package_dir = Path(skylag.__file__).parent
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.write(source, source.relative_to(package_dir.parent))
    directory = Folder(spark, new_scratch_path(spark, "library"))
    directory.create("skylag-tasks.zip", buffer.getvalue())
    context.addPyFile(f"{directory.uri}/skylag-tasks.zip")
    _contexts_with_library.add(context)


def _release_free_memory() -> None:
    """Release unused memory, or reused workers would retain Arrow's and NumPy's peak allocations."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
