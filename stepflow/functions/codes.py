"""Column expressions for a visit's diagnosis, procedure and drug code arrays.

Null arrays are treated as empty and null elements are ignored.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepflow.domain import CODE_LISTS, KINDS

_KIND_STRIDE = 1 << 32
_CODE_OFFSET = 1 << 31


def code_list(codes: str) -> Column:
    """Return the non-null codes, preserving order and duplicates."""
    return F.expr(f"array_compact(coalesce({codes}, array()))")


def code_set(codes: str) -> Column:
    """Return the distinct non-null codes in order of first occurrence."""
    return F.expr(f"array_except(coalesce({codes}, array()), array(int(NULL)))")


def explode_by_kind(
    get_codes: Callable[[str], Column], kinds: Sequence[str] = KINDS
) -> Column:
    """Explode into one ``(kind, codes)`` row per kind, reading each array with ``get_codes``."""
    structs = [
        F.struct(F.lit(kind).alias("kind"), get_codes(CODE_LISTS[kind]).alias("codes"))
        for kind in kinds
    ]
    return F.inline(F.array(*structs))


def known_codes(kind: str, vocabulary_size: int, offset: int = 0) -> Column:
    """Return the distinct in-vocabulary codes of one kind, shifted by ``offset``."""
    valid_codes = F.filter(
        code_set(CODE_LISTS[kind]), lambda code: code.between(0, vocabulary_size - 1)
    )
    return F.transform(valid_codes, lambda code: code + offset)


def node_key(kind: str, code: str) -> Column:
    """Encode kind and code as one long that sorts by kind, then code; null for an unknown kind."""
    when_clauses = " ".join(f"WHEN '{name}' THEN {_base_key(name)}L" for name in KINDS)
    return F.expr(f"CASE {kind} {when_clauses} END + {code}")


def node_keys() -> Column:
    """Return the node keys of a visit's distinct codes, ordered by kind, then first occurrence."""

    def encode_keys(kind: str) -> Column:
        return F.transform(
            code_set(CODE_LISTS[kind]), lambda code: code + _base_key(kind)
        )

    return F.concat(*map(encode_keys, KINDS))


def node_kind(key: str) -> Column:
    """Extract the kind from a node key."""
    kind_literals = ", ".join(f"'{kind}'" for kind in KINDS)
    return F.expr(f"elt(int({key} div {_KIND_STRIDE}) + 1, {kind_literals})")


def node_code(key: Column | str) -> Column:
    """Extract the code from a node key."""
    return (F.pmod(key, _KIND_STRIDE) - _CODE_OFFSET).cast("int")


def is_of_kind(key: Column, kind: str) -> Column:
    """Check whether a node key is of the given kind."""
    return key.between(
        _base_key(kind) - _CODE_OFFSET, _base_key(kind) + _CODE_OFFSET - 1
    )


def _base_key(kind: str) -> int:
    return KINDS.index(kind) * _KIND_STRIDE + _CODE_OFFSET
