"""Uid expressions: shape classes and a reproducible pool of random UUIDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_UUID_ANY_CASE = "(?i)" + _UUID
_LOWER_UUID = rf"^{_UUID}\z"
_ANY_CASE_UUID = rf"^{_UUID_ANY_CASE}\z"
_WHITE = r"^\s+|\s+\z"

# Shape classes, in the order they are tested.
SHAPES = ["uuid", "uuid_upper", "padded", "empty", "other"]


def uid_shape(uid: Column) -> Column:
    """``uuid`` (lower-case 8-4-4-4-12 hex), ``uuid_upper`` (any case), ``padded``
    (either after removing surrounding white space), ``empty`` or ``other``."""
    stripped = F.regexp_replace(uid, _WHITE, "")
    return (F.when(uid.rlike(_LOWER_UUID), "uuid")
            .when(uid.rlike(_ANY_CASE_UUID), "uuid_upper")
            .when(stripped.rlike(_ANY_CASE_UUID), "padded")
            .when(uid == "", "empty")
            .otherwise("other"))


def normalised_uid(uid: Column) -> Column:
    """Lower case without surrounding white space, for loose comparisons."""
    return F.lower(F.regexp_replace(uid, _WHITE, ""))


def random_uuid(seed: Column, idx: Column, attempt: Column) -> Column:
    """A version-4 UUID string derived from ``md5(seed:idx:attempt)``.

    The version nibble is set to 4 and the variant nibble to one of 8, 9, a, b
    taken from the hash, so the result is a valid random UUID and the same
    inputs always give the same value.
    """
    h = F.md5(F.concat_ws(":", seed.cast("string"), idx.cast("string"), attempt.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), F.lit(4)) + 1), 1)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def uniform_index(seed: Column, n: Column, size: int | Column) -> Column:
    """An index in ``0 .. size-1`` drawn from ``md5(seed:n)``, uniform over many ``n``."""
    h = F.md5(F.concat(seed.cast("string"), F.lit(":"), n.cast("string")))
    size_col = size if isinstance(size, Column) else F.lit(size)
    return F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint"), size_col.cast("bigint")).cast("int")
