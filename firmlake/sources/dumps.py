"""Read and write dumps of raw hits, as splittable JSON Lines or as one indented JSON array per file."""

from __future__ import annotations

import io
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate, batched
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmlake.functions.json_items import indent_json, load_with_items, stream_items
from firmlake.functions.portions import split_batches
from firmlake.operators.hits import decode_hits
from firmlake.operators.joins import LookupTable
from firmlake.operators.relational import union_all
from firmlake.session import set_default_batch_size
from firmlake.storage.files import resolve_path_in_task
from firmlake.storage.parquet import create_overwrite_writer

# A file's format is one of these two values or, for an indented array, its indent string.
_LINES, _STREAMED = "lines", "streamed"
_HITS_PER_BATCH = 256
_PEEK_BYTES = 4096
_ARRAY_START_PATTERN = re.compile(
    rb"(?:\xef\xbb\xbf)?\s*\[(?:\r?\n([ \t]+)\{\r?\n\1[ \t])?"
)
_ARRAY_END_PATTERN = re.compile(r"\n\]\s*\Z")
_FILE_POSITION_EXPRS = (
    "_metadata.file_path AS file",
    "_metadata.file_block_start AS block",
)
# Hit numbers reserved per byte of a file. Even a compressed file stays below this density.
_HITS_PER_BYTE = 1024


def write_json_lines(
    hits_df: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Write the well-formed JSON in ``hit`` as JSON Lines, optionally partitioned by the ``partition_by`` column."""
    # In well-formed JSON, line breaks occur only between tokens, so they are safe to replace with spaces.
    json_line = F.regexp_replace("hit", r"[\r\n]+", " ").alias("hit")
    output_df = (
        hits_df.select(json_line, partition_by)
        if partition_by
        else hits_df.select(json_line)
    )
    create_overwrite_writer(output_df, path).partitionBy(
        [partition_by] if partition_by else []
    ).text(path)


def _serialize_json_arrays(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "hit"):
        items_by_partition = defaultdict(list)
        for partition_value, text in zip(
            batch["folder"].to_pylist(), batch["hit"].to_pylist()
        ):
            items_by_partition[partition_value].append(indent_json(text, depth=1))
        for partition_value, items in items_by_partition.items():
            yield pa.record_batch(
                {
                    "folder": [partition_value],
                    "hit": ["[\n" + ",\n".join(items) + "\n]"],
                }
            )


def write_json_arrays(
    hits_df: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Write hits as indented JSON arrays. Each file holds at most one chunk of a batch to bound memory usage."""
    set_default_batch_size(hits_df.sparkSession)
    partition_col = F.col(partition_by).cast("string") if partition_by else F.lit("")
    arrays_df = hits_df.select(partition_col.alias("folder"), "hit").mapInArrow(
        _serialize_json_arrays, "folder string, hit string"
    )
    output_df = (
        arrays_df.withColumnRenamed("folder", partition_by)
        if partition_by
        else arrays_df.drop("folder")
    )
    create_overwrite_writer(output_df, path).option("maxRecordsPerFile", 1).partitionBy(
        [partition_by] if partition_by else []
    ).text(path)


def _detect_file_format(uri: str) -> str:
    """Detect a file's format from its leading and trailing bytes."""
    filesystem, path = resolve_path_in_task(uri)
    with filesystem.open_input_stream(path) as stream:
        start_match = _ARRAY_START_PATTERN.match(stream.read(_PEEK_BYTES))
    if not start_match:
        return _LINES
    with filesystem.open_input_file(path) as file:
        file.seek(max(0, file.size() - _PEEK_BYTES))
        end_match = _ARRAY_END_PATTERN.search(file.read().decode("latin-1"))
    return start_match[1].decode() if start_match[1] and end_match else _STREAMED


def _list_dump_files(spark: SparkSession, path: str) -> pa.Table:
    """Collect the ``file``, ``length`` and ``form`` of each file at or below ``path``, sorted by name.

    Collecting is safe because Spark already holds a file listing of this size on the driver.
    """

    @F.arrow_udf("string")
    def detect_formats(uris: pa.Array) -> pa.Array:
        return pa.array(map(_detect_file_format, uris.to_pylist()), pa.string())

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    metadata_df = files_df.selectExpr("_metadata.file_path AS file", "length")
    return (
        metadata_df.withColumn("form", detect_formats("file")).toArrow().sort_by("file")
    )


def _parse_array_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "hit"):
        row_indices, hits = [], []
        for row_index, text in enumerate(batch["hit"].to_pylist()):
            text = re.sub(r"\A\ufeff?\s*[\[,]?", "[", text) + (
                "" if _ARRAY_END_PATTERN.search(text) else "}]"
            )
            try:
                items = load_with_items(text)
            except ValueError as error:
                raise ValueError(
                    f"A broken JSON array in {batch['file'][row_index]}"
                ) from error
            row_indices += [row_index] * len(items)
            hits += [item.text for item in items]
        file_positions = batch.drop_columns("hit").take(
            pa.array(row_indices, pa.int64())
        )
        yield file_positions.append_column("hit", pa.array(hits, pa.string()))


def _stream_array_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
        filesystem, path = resolve_path_in_task(uri)
        with io.TextIOWrapper(
            filesystem.open_input_stream(path), encoding="utf-8-sig", newline=""
        ) as stream:
            try:
                for hits in batched(stream_items(stream), _HITS_PER_BATCH):
                    yield pa.record_batch(
                        {
                            "file": [uri] * len(hits),
                            "block": [0] * len(hits),
                            "hit": hits,
                        }
                    )
            except (ValueError, RecursionError) as error:
                raise ValueError(f"A broken JSON array in {uri}") from error


def _read_files_in_format(
    spark: SparkSession, uris: list[str], file_format: str
) -> DataFrame:
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris]
    if file_format == _LINES:
        return (
            spark.read.text(escaped_paths)
            .selectExpr(*_FILE_POSITION_EXPRS, "value AS hit")
            .filter("trim(hit) != ''")
        )
    if file_format == _STREAMED:
        files_df = (
            spark.read.format("binaryFile")
            .load(escaped_paths)
            .selectExpr("_metadata.file_path AS file")
        )
        return files_df.mapInArrow(
            _stream_array_items, "file string, block bigint, hit string"
        )
    # JSON strings can't contain raw newlines, so in an indented array this separator matches only the end of an item.
    fragments_df = spark.read.text(
        escaped_paths, lineSep=f"\n{file_format}}}"
    ).selectExpr(*_FILE_POSITION_EXPRS, "value AS hit")
    return fragments_df.mapInArrow(_parse_array_items, fragments_df.schema)


def _number_rows_within_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    row_counts = Counter()
    for block_ids in batches:
        row_numbers = []
        for block_id in block_ids.to_pylist():
            row_numbers.append(row_counts[block_id])
            row_counts[block_id] += 1
        yield pa.array(row_numbers, pa.int64())


def read_raw_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Read the dump files at or below ``path`` into one row per hit: ``file``, ``hit_no`` and the raw JSON ``hit``.

    ``hit_no`` increases by file name and then by position in the file, regardless of how Spark assigns files to tasks.
    The format is detected from a file's content, not its name. Indented arrays are split at item boundaries, so even a
    single large file is read in parallel. Compressed or unindented arrays are not splittable, so each is streamed by
    one task in small batches. A malformed array raises an error.
    """
    set_default_batch_size(spark)
    listing = _list_dump_files(spark, path)
    uris_by_format = defaultdict(list, {_LINES: []})
    for uri, file_format in zip(
        listing["file"].to_pylist(), listing["form"].to_pylist()
    ):
        uris_by_format[file_format].append(uri)
    hits_df = union_all(
        _read_files_in_format(spark, uris, file_format)
        for file_format, uris in uris_by_format.items()
    )

    block_row_number = F.arrow_udf(
        _number_rows_within_blocks, "bigint"
    ).asNondeterministic()(F.xxhash64("file", "block"))
    file_offsets = pa.array(
        accumulate(listing["length"].to_pylist(), initial=0), pa.int64()
    )[: len(listing)]
    offset_lookup = LookupTable(
        spark.createDataFrame(
            pa.table({"file": listing["file"], "start": file_offsets})
        ),
        ["file"],
    )
    positioned_df = offset_lookup.onto(hits_df.withColumn("place", block_row_number))
    return positioned_df.selectExpr(
        "file", f"(start + block) * {_HITS_PER_BYTE} + place AS hit_no", "hit"
    )


def read_dumps(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Decode ``read_raw_dumps`` output with ``schema``. Unparseable hits raise an error, as a dump should have none."""
    decoded_df = decode_hits(read_raw_dumps(spark, path).drop("hit_no"), schema)
    parse_error = F.raise_error(F.concat(F.lit("An unreadable hit in "), "file"))
    return decoded_df.filter(
        F.when(F.col("readable"), True).otherwise(parse_error)
    ).select("file", *schema.names)
