"""Text functions: Unicode normalization, control characters, address shapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# C0 control characters that make a title invalid: U+0000-U+0008, U+000B, U+000C,
# U+000E-U+001F.  Tab, LF, CR, DEL and everything above pass.
C0_CONTROL_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"

# Anonymous editors show up as IPv4 dotted-decimal or IPv6 addresses.
IPV4_PATTERN = r"((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\z"
IPV6_PATTERN = (
    r"^(([0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|([0-9A-Fa-f]{1,4}:){1,7}:"
    r"|([0-9A-Fa-f]{1,4}:){1,6}:[0-9A-Fa-f]{1,4}"
    r"|([0-9A-Fa-f]{1,4}:){1,5}(:[0-9A-Fa-f]{1,4}){1,2}"
    r"|([0-9A-Fa-f]{1,4}:){1,4}(:[0-9A-Fa-f]{1,4}){1,3}"
    r"|([0-9A-Fa-f]{1,4}:){1,3}(:[0-9A-Fa-f]{1,4}){1,4}"
    r"|([0-9A-Fa-f]{1,4}:){1,2}(:[0-9A-Fa-f]{1,4}){1,5}"
    r"|[0-9A-Fa-f]{1,4}:(:[0-9A-Fa-f]{1,4}){1,6}"
    r"|:((:[0-9A-Fa-f]{1,4}){1,7}|:))\z"
)


def _make_normalizer(form: str):
    # Built in a closure so the function ships by value to Python workers that
    # do not have this package on their path.
    def normalize(texts):
        import unicodedata

        def one(t):
            if t is None:
                return None
            if t.isascii():
                return t
            return unicodedata.normalize(form, t)

        return texts.map(one, na_action="ignore")

    return F.pandas_udf(normalize, T.StringType())


_NORMALIZERS: dict[str, object] = {}


def normalize_unicode(col: Column | str, form: str = "NFC") -> Column:
    """Unicode-normalize a string column (Arrow-batched); NULL stays NULL."""
    if form not in _NORMALIZERS:
        _NORMALIZERS[form] = _make_normalizer(form)
    c = F.col(col) if isinstance(col, str) else col
    return _NORMALIZERS[form](c)


def has_c0_control(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(C0_CONTROL_PATTERN)


def is_ip_address(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    # An IPv4 address at the end of an IPv6 address stands for its last two groups.
    groups = F.regexp_replace(c, ":" + IPV4_PATTERN, ":0:0")
    return c.rlike("^" + IPV4_PATTERN) | groups.rlike(IPV6_PATTERN)
