"""Profile the fields and types in JSON hits, and flatten them without a declared schema."""

from __future__ import annotations

import itertools
import json
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import getitem

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from firmlake.functions.json_items import encodable
from firmlake.functions.json_text import from_strict_json
from firmlake.functions.nested import let, quoted
from firmlake.operators import inferred, wide
from firmlake.operators.flatten import BESIDE_SOURCE, leaves
from firmlake.operators.hits import decode_hits, filter_readable
from firmlake.operators.inferred import LONG_WHOLE, WHOLE, Path
from firmlake.operators.relational import prevent_inlining
from firmlake.schemas import TEXT

# Column that preserves the raw JSON when the hits have more fields than the caller's column limit.
WHOLE_HIT = "_whole_hit"
# Selecting nested fields is fastest per row, but planning time is quadratic in the number of fields. Above this
# threshold, they are extracted through a JSON round trip, which produces the same values.
SELECTED_AT_ONCE = 500

# Matches a numbered leaf in compact JSON. Strings are consumed whole, so their contents can't be mistaken for a leaf.
_LEAF_MEMBER = r'"_leaf\d+":(?:"(?:[^"\\]++|\\.)*+"|[^,}]+)'
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        value_counts, hit_counts = Counter(), Counter()
        for text in batch["hit"]:
            path_types = []
            stack = list(json.loads(text.as_py()).items())
            while stack:
                path, value = stack.pop()
                value_type = type(value)
                path_types.append((path, _JSON_TYPES[value_type]))
                if value_type is dict:
                    stack += [(f"{path}.{key}", item) for key, item in value.items()]
                elif value_type is list:
                    stack += [(f"{path}[]", item) for item in value]
            value_counts.update(path_types)
            hit_counts.update(set(path_types))
        if value_counts:
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "path": encodable(path),
                        "json_type": json_type,
                        "value_count": count,
                        "hit_count": hit_counts[path, json_type],
                    }
                    for (path, json_type), count in value_counts.items()
                ]
            )


def profile_value_types(raw: DataFrame) -> DataFrame:
    """Count the values and hits for each ``path`` and ``json_type`` in the readable hits.

    Paths join object keys with ``.`` and mark array elements with ``[]``. Each batch is aggregated map-side, so only
    counts are shuffled.
    """
    partial_counts = filter_readable(raw.select("hit")).mapInArrow(
        _count_values,
        "path string, json_type string, value_count bigint, hit_count bigint",
    )
    return partial_counts.groupBy("path", "json_type").agg(
        *(F.sum(name).alias(name) for name in ("value_count", "hit_count"))
    )


def _iter_members(text: str) -> Iterator[tuple[Path, object]]:
    """Yield the path and value of every member of a JSON object, descending into objects but not arrays."""
    stack = [((), json.loads(text))]
    while stack:
        parent, members = stack.pop()
        for key, value in members.items():
            if type(value) is dict:
                stack.append(((*parent, key), value))
            yield (*parent, key), value


def _get_value_kind(value: object) -> str:
    if type(value) is int and abs(value) < 1 << 63:
        return WHOLE if float(value) == value else LONG_WHOLE
    return _JSON_TYPES[type(value)]


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hit_counts = Counter(
            (path, _get_value_kind(value))
            for text in batch["hit"]
            for path, value in _iter_members(text.as_py())
        )
        if hit_counts:
            yield pa.RecordBatch.from_pylist(
                [
                    {"path": [*map(encodable, path)], "kind": kind, "hits": count}
                    for (path, kind), count in hit_counts.items()
                ]
            )


def _extract_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_no, text in zip(batch["row_no"].to_pylist(), batch["hit"]):
            rows = [
                {
                    "row_no": row_no,
                    "path": [*map(encodable, path)],
                    "value": json.dumps(value),
                }
                for path, value in _iter_members(text.as_py())
                if type(value) is not dict
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def explode_fields(raw: DataFrame) -> DataFrame:
    """Return the readable hits in long format: the hit's ``row_no``, and each field's ``path`` and JSON ``value``."""
    numbered_df = filter_readable(raw.select("hit")).withColumn(
        "row_no", F.monotonically_increasing_id()
    )
    return numbered_df.mapInArrow(
        _extract_values, "row_no bigint, path array<string>, value string"
    )


@dataclass(frozen=True)
class FieldProfile:
    """The value ``kinds`` of each field outside arrays that isn't always an object. ``has_rest`` flags truncation."""

    kinds: Mapping[Path, set[str]]
    has_rest: bool

    def types(self) -> dict[Path, DataType]:
        """Return the inferred type of each field. Arrays and mixed types are read as JSON text."""
        return {
            path: inferred.infer_column_type(kinds)
            for path, kinds in self.kinds.items()
        }

    def hiding_objects(self, types: Mapping[Path, DataType]) -> set[Path]:
        """Return the paths in ``types`` that would read an object as text, although its members have their own columns."""
        return {
            path
            for path, dtype in types.items()
            if dtype == TEXT and "object" in self.kinds[path]
        }

    def columns(
        self,
        types: Mapping[Path, DataType],
        taken: Iterable[str],
        declared_paths: Collection[Path] = (),
    ) -> dict[Path, StructField]:
        """Build a column for each path in ``types``, envelope first. ``declared_paths`` take priority in name collisions."""

        def build_column(path: Path) -> StructField:
            kinds = self.kinds[path]
            return inferred.build_struct_field(
                path, () if kinds == {"object"} else kinds, types[path]
            )

        output_order = sorted(types, key=lambda path: (path[0] == "_source", path))
        naming_order = sorted(output_order, key=lambda path: path not in declared_paths)
        by_path = dict(
            zip(
                naming_order,
                inferred.resolve_name_collisions(
                    map(build_column, naming_order), (*taken, WHOLE_HIT)
                ),
            )
        )
        return {path: by_path[path] for path in output_order}

    def undeclared(self, schema: StructType) -> dict[Path, DataType]:
        """Return the types of the fields that are neither declared in ``schema`` nor nested under one of its leaves."""
        declared_paths = {path for path, _ in leaves(schema)}
        declared_prefixes = {
            prefix for path in declared_paths for prefix in _path_prefixes(path)
        }
        types = self.types()
        return {
            path: types[path]
            for path in types
            if path not in declared_prefixes
            and declared_paths.isdisjoint(_path_prefixes(path))
        }


def _path_prefixes(path: Path) -> list[Path]:
    return [path[: depth + 1] for depth in range(len(path))]


def infer_fields(raw: DataFrame, max_columns: int | None = None) -> FieldProfile:
    """Profile the document and envelope fields of readable hits, optionally only the ``max_columns`` most frequent."""
    partial_counts = filter_readable(raw.select("hit")).mapInArrow(
        _count_fields, "path array<string>, kind string, hits bigint"
    )
    by_path = partial_counts.filter("startswith(path[0], '_')").groupBy("path")
    kinds = F.array_remove(F.collect_set("kind"), "null").alias("kinds")
    field_counts = by_path.agg(kinds, F.sum("hits").alias("hits")).filter(
        "kinds != array('object')"
    )
    rows = (
        field_counts.orderBy(F.desc("hits"), "path")
        .limit(wide.get_key_fetch_limit(raw.sparkSession, max_columns))
        .collect()
    )
    selected = sorted(rows[:max_columns])
    wide.validate_column_count(raw.sparkSession, len(selected))
    return FieldProfile(
        {tuple(row.path): set(row.kinds) for row in selected},
        has_rest=len(rows) > len(selected),
    )


def build_nested_schema(fields: Mapping[Path, DataType]) -> StructType:
    """Build a nested schema from leaf paths. A field that is both a leaf and an object becomes a struct."""
    children_by_name: dict[str, dict[Path, DataType]] = defaultdict(dict)
    for path, dtype in fields.items():
        children_by_name[path[0]][path[1:]] = dtype
    struct_fields = []
    for name, children in children_by_name.items():
        leaf_type = children.pop((), None)
        struct_fields.append(
            StructField(name, build_nested_schema(children) if children else leaf_type)
        )
    return StructType(struct_fields)


def _number_fields(schema: StructType, counter: Iterator[int]) -> StructType:
    """Give fields numbered names, since JSON keys that differ only in case can't be selected by name."""

    def build_numbered_field(dtype: DataType) -> StructField:
        if isinstance(dtype, StructType):
            return StructField(
                f"_object{next(counter)}", _number_fields(dtype, counter)
            )
        return StructField(f"_leaf{next(counter)}", dtype)

    return StructType([build_numbered_field(field.dataType) for field in schema])


def _flatten_leaves(struct_col: Column, numbered_schema: StructType) -> Column:
    """Flatten all nested leaves into one struct, using a single expression regardless of the leaf count."""
    members = F.regexp_extract_all(
        F.to_json(struct_col, {"ignoreNullFields": "true"}), F.lit(_LEAF_MEMBER), 0
    )
    flat_schema = StructType(
        [StructField(path[-1], dtype) for path, dtype in leaves(numbered_schema)]
    )
    return F.from_json(
        F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")),
        flat_schema,
        {"mode": "FAILFAST"},
    )


def _with_leaves(
    rows: DataFrame, schema: StructType, counter: Iterator[int]
) -> tuple[DataFrame, dict[Path, str]]:
    """Return the rows with ``hit`` decoded, and a SQL expression for each leaf of ``schema``."""
    layer_col = f"_layer{next(counter)}"
    numbered_schema = _number_fields(schema, counter)
    numbered_paths = {
        path: numbered_path
        for (path, _), (numbered_path, _) in zip(
            leaves(schema), leaves(numbered_schema)
        )
    }
    decoded = from_strict_json("hit", schema).cast(numbered_schema)
    if len(numbered_paths) > SELECTED_AT_ONCE:
        leaf_cols = F.inline(F.array(_flatten_leaves(decoded, numbered_schema)))
        return rows.select("*", leaf_cols), {
            path: numbered_path[-1] for path, numbered_path in numbered_paths.items()
        }
    leaf_exprs = {
        path: ".".join((layer_col, *numbered_path))
        for path, numbered_path in numbered_paths.items()
    }
    return rows.withColumn(layer_col, prevent_inlining(decoded)), leaf_exprs


def _iter_schema_layers(types: Mapping[Path, DataType]) -> Iterator[StructType]:
    """Yield schemas that together cover every path as a leaf. Several are needed if a leaf also has nested fields."""
    remaining = dict(types)
    while remaining:
        yield (schema := build_nested_schema(remaining))
        for path, _ in leaves(schema):
            del remaining[path]


def _is_object_by_path(paths: Iterable[Path]) -> Column:
    """Map each path's ``path_to_map_key`` to whether ``hit`` has an object at that path.

    Once read as text, an object is indistinguishable from a string that contains JSON.
    """

    def build_layer_map(schema: StructType) -> Column:
        numbered_schema = _number_fields(schema, itertools.count())

        def build_flags(decoded: Column) -> Column:
            return F.array(
                *(
                    reduce(getitem, numbered_path, decoded).isNotNull()
                    for numbered_path, _ in leaves(numbered_schema)
                )
            )

        keys = F.lit([inferred.path_to_map_key(path) for path, _ in leaves(schema)])
        return F.map_from_arrays(
            keys,
            let(from_strict_json("hit", schema).cast(numbered_schema), build_flags),
        )

    return F.map_concat(
        *map(
            build_layer_map,
            _iter_schema_layers(dict.fromkeys(sorted(paths), MapType(TEXT, TEXT))),
        )
    )


def _flatten_hits(
    raw: DataFrame,
    fields: FieldProfile,
    types: Mapping[Path, DataType],
    declared_paths: Collection[Path] = (),
) -> DataFrame:
    """Replace ``hit`` with one column per path in ``types``. Append the raw JSON if the profile was truncated."""
    df = raw
    leaf_exprs = {}
    counter = itertools.count()
    for schema in _iter_schema_layers(types):
        df, layer_exprs = _with_leaves(df, schema, counter)
        leaf_exprs |= layer_exprs
    if mixed_paths := fields.hiding_objects(types):
        df = df.select(
            "*", prevent_inlining(_is_object_by_path(mixed_paths)).alias("_objects")
        )
    for path in mixed_paths:
        leaf_exprs[path] = (
            f"if(_objects[string(X'{inferred.path_to_map_key(path).encode().hex()}')], NULL, {leaf_exprs[path]})"
        )

    passthrough_cols = [name for name in raw.columns if name != "hit"]
    columns = fields.columns(types, passthrough_cols, declared_paths)
    struct_col = F.expr(f"struct({', '.join(map(leaf_exprs.get, columns))})")
    raw_json_cols = [F.col("hit").alias(WHOLE_HIT)] if fields.has_rest else []
    return df.select(
        *map(quoted, passthrough_cols),
        *inferred.struct_to_columns(struct_col, list(columns.values())),
        *raw_json_cols,
    )


def _build_field_map(fields: FieldProfile, types: Mapping[Path, DataType]) -> Column:
    """Build the ``inferred.FIELD_MAP_COLUMN`` map from the values of ``hit`` at the paths in ``types``."""

    def build_layer_map(schema: StructType) -> Column:
        numbered_schema = _number_fields(schema, itertools.count())
        struct_col = _flatten_leaves(
            from_strict_json("hit", schema).cast(numbered_schema), numbered_schema
        )
        return wide.struct_to_map(
            struct_col, (inferred.path_to_map_key(path) for path, _ in leaves(schema))
        )

    field_map = F.map_concat(*map(build_layer_map, _iter_schema_layers(types)))
    mixed_paths = fields.hiding_objects(types)
    if not mixed_paths:
        return field_map
    return let(
        _is_object_by_path(mixed_paths),
        lambda is_object: F.map_filter(
            field_map, lambda key, _: ~is_object[key].eqNullSafe(True)
        ),
    )


def flatten_inferred(raw: DataFrame, max_columns: int | None = None) -> DataFrame:
    """Return one row per readable hit, with the other columns of ``raw``, the envelope and all inferred fields.

    A field that is an object in only some hits gets columns for its members, plus its own column for the non-object
    values. If ``max_columns`` excludes any fields, the raw JSON is preserved in ``WHOLE_HIT``.
    """
    fields = infer_fields(raw, max_columns)
    return _flatten_hits(filter_readable(raw), fields, fields.types())


def flatten_plain(
    raw: DataFrame, schema: StructType, max_columns: int | None = None
) -> DataFrame:
    """Flatten like ``flatten_inferred``, but keep every row and drop fields that are an array in any hit.

    Types are inferred from the data, so even mistyped values are preserved. Fields in ``schema`` always get a column.
    """
    fields = infer_fields(raw, max_columns)
    non_null_kinds = {path: kinds for path, kinds in fields.kinds.items() if kinds}
    observed_paths = {
        prefix for path in fields.kinds for prefix in _path_prefixes(path)[:-1]
    } | set(non_null_kinds)
    missing_types = {
        path: dtype
        for path, dtype in leaves(schema)
        if path not in observed_paths and not isinstance(dtype, ArrayType)
    }
    observed_types = {
        path: dtype
        for path, dtype in fields.types().items()
        if path in non_null_kinds and "array" not in non_null_kinds[path]
    }
    # A declared field with no scalar values may still contain an empty object.
    full_profile = FieldProfile(
        dict.fromkeys(missing_types, {"object"}) | non_null_kinds, fields.has_rest
    )
    return _flatten_hits(
        raw,
        full_profile,
        missing_types | observed_types,
        {path for path, _ in leaves(schema)},
    )


def decode_extended(
    raw: DataFrame, schema: StructType, fields: FieldProfile, taken: Iterable[str] = ()
) -> tuple[DataFrame, list[StructField]]:
    """Return the ``decode_hits`` output with undeclared ``fields`` packed into a map, and the columns it expands to.

    ``unwrap_hits`` adds the map to the document as ``inferred.FIELD_MAP_COLUMN``. Each column is named by its path,
    with a suffix if that name is in ``taken`` or would collide once the hit is flattened.
    """
    declared_names = {
        "_".join(prefix).removeprefix("_source_")
        for path, _ in leaves(schema)
        for prefix in _path_prefixes(path)
    }
    decoded_df = decode_hits(raw, schema)
    types = fields.undeclared(schema)
    columns = fields.columns(
        types, {*taken, *declared_names, *decoded_df.columns, inferred.FIELD_MAP_COLUMN}
    )
    if types:
        decoded_df = decoded_df.withColumn(
            BESIDE_SOURCE + inferred.FIELD_MAP_COLUMN, _build_field_map(fields, types)
        )
    if fields.has_rest:
        decoded_df = decoded_df.withColumn(BESIDE_SOURCE + WHOLE_HIT, F.col("hit"))
    return decoded_df, list(columns.values())
