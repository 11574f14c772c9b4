"""Apply Python functions to Arrow batches of texts in slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from marketlens.llm.documents import temp_column_name
from marketlens.session import create_work_folder
from marketlens.sources import files

SLICE_BYTES = 1 << 20


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so that tasks can import it even where it is not installed."""
    _distribute_package_once(spark.sparkContext)


@cache
def _distribute_package_once(spark_context) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        # The package was imported from an archive, which Spark has already distributed to the executors.
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{create_work_folder(spark)}/{package_dir.name}-tasks.zip"
    files.write_new_file(spark, path, archive.getvalue())
    spark_context.addPyFile(path)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a binary array into consecutive slices of about ``SLICE_BYTES``. A larger value is never split."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def make_batch_udf(
    func: Callable[..., Iterable], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with one list per input column. The first column must be binary."""
    distribute_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice].to_pylist() for column in columns))
            for row_slice in iter_slices(columns[0])
        )
        return pa.chunked_array(
            [pa.array(list(values), arrow_type) for values in results], arrow_type
        ).combine_chunks()

    return apply_to_slices


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Like ``make_batch_udf``, but call ``func`` once per row with that row's values."""
    return make_batch_udf(lambda *columns: map(func, *columns), return_type)


def flat_map_rows(
    df: DataFrame,
    data: Column,
    keep_columns: list[Column | str],
    func: Callable[[bytes], list[tuple]],
    fields_ddl: str,
) -> DataFrame:
    """Emit ``keep_columns`` and the fields in ``fields_ddl`` for each tuple ``func`` returns for binary ``data``."""
    distribute_package(df.sparkSession)
    result_schema = StructType.fromDDL(fields_ddl)
    arrow_type = to_arrow_type(result_schema)
    data_column = temp_column_name()

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[data_column]):
                results = pa.array(
                    [
                        func(value)
                        for value in batch[data_column][row_slice].to_pylist()
                    ],
                    pa.list_(arrow_type),
                )
                passthrough = (
                    batch[row_slice]
                    .drop_columns(data_column)
                    .take(results.value_parent_indices())
                )
                columns = [*passthrough.columns, *results.flatten().flatten()]
                yield pa.record_batch(
                    columns, [*passthrough.schema.names, *result_schema.names]
                )

    projected = df.select(*keep_columns, data.alias(data_column))
    return projected.mapInArrow(
        apply_to_slices,
        StructType([*projected.schema.fields[:-1], *result_schema.fields]),
    )
