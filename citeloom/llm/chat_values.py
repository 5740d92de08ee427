"""A common interface for accessing chat record fields in typed structs and parsed JSON."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from citeloom.sources.tables import UNLIMITED_JSON_SIZE_OPTIONS


@dataclass(frozen=True)
class TypedValue:
    """A column with a known data type. Fields missing from the schema resolve to null."""

    column: Column
    kind: DataType

    def paths(self, depth: int) -> set[str]:
        """Return the nested field paths up to ``depth``; ``[]`` denotes any array element."""
        return set(_typed_paths(self.kind, "", depth))

    def field(self, path: str) -> "TypedValue":
        name, _, subpath = path.partition(".")
        if not isinstance(self.kind, StructType) or name not in self.kind.names:
            return TypedValue(F.lit(None).cast("string"), StringType())
        child = TypedValue(self.column[name], self.kind[name].dataType)
        return child.field(subpath) if subpath else child

    def each(self, function: Callable[["TypedValue"], Column]) -> Column:
        """Apply ``function`` to each element, or return null if the value is not an array."""
        if not isinstance(self.kind, ArrayType):
            array_type = ArrayType(StringType())
            return TypedValue(F.lit(None).cast(array_type), array_type).each(function)
        return F.transform(
            self.column, lambda x: function(TypedValue(x, self.kind.elementType))
        )

    def scalar(self) -> Column:
        """Return the value as a string, or null for arrays, maps and structs."""
        return (F.lit(None) if self._is_nested() else self.column).cast("string")

    def string(self) -> Column:
        """Return the value as a string, serializing arrays, maps and structs to JSON."""
        return F.to_json(self.column) if self._is_nested() else self.scalar()

    def _is_nested(self) -> bool:
        return isinstance(self.kind, ArrayType | MapType | StructType)


@dataclass(frozen=True)
class JsonValue:
    """A variant column with the same methods as ``TypedValue``. Its field paths vary by row."""

    column: Column

    def paths(self, depth: int) -> Column:
        return F.array_sort(
            F.array_distinct(_json_paths(self.column, F.lit(""), depth))
        )

    def field(self, path: str) -> "JsonValue":
        return JsonValue(F.try_variant_get(self.column, f"$.{path}", "variant"))

    def each(self, function: Callable[["JsonValue"], Column]) -> Column:
        elements = F.try_variant_get(self.column, "$", "array<variant>")
        return F.transform(elements, lambda element: function(JsonValue(element)))

    def scalar(self) -> Column:
        return F.when(~F.schema_of_variant(self.column).contains("<"), self.string())

    def string(self) -> Column:
        return F.try_variant_get(self.column, "$", "string")


Value = TypedValue | JsonValue


def parse_json_variant(text: Column) -> Column:
    """Parse a JSON string into a variant, returning null on failure.

    Falls back to ``from_json`` because ``try_parse_json`` returns null for very long strings.
    """
    parsed_array = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")),
        "array<variant>",
        UNLIMITED_JSON_SIZE_OPTIONS,
    )
    return F.coalesce(
        F.try_parse_json(text),
        F.when(F.size(parsed_array) == 1, F.get(parsed_array, 0)),
    )


def _typed_paths(data_type: DataType, prefix: str, depth: int) -> Iterator[str]:
    for field in data_type if depth and isinstance(data_type, StructType) else ():
        path = prefix + field.name
        child_type = field.dataType
        yield path
        if isinstance(child_type, ArrayType):
            path = f"{path}[]"
            child_type = child_type.elementType
        yield from _typed_paths(child_type, f"{path}.", depth - 1)


def _json_paths(value: Column, prefix: Column, depth: int) -> Column:
    def get_field_paths(field: Column) -> Column:
        path = F.concat(prefix, field.key)
        if depth == 1:
            return F.array(path)

        def get_child_paths(child: Column, separator: str) -> Column:
            return _json_paths(child, F.concat(path, F.lit(separator)), depth - 1)

        element_paths = F.flatten(
            JsonValue(field.value).each(lambda x: get_child_paths(x.column, "[]."))
        )
        return F.array_union(
            F.array(path), F.coalesce(element_paths, get_child_paths(field.value, "."))
        )

    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    return F.coalesce(
        F.flatten(F.transform(fields, get_field_paths)), F.array().cast("array<string>")
    )
