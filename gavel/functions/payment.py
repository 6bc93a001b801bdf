"""Payment-gateway query strings: canonical form and HMAC-SHA512 signatures.

The signature is computed with built-in ``sha2`` over binary columns
(HMAC = H((K ^ opad) || H((K ^ ipad) || message))), so signing and verifying
stay in the JVM. The key is a job parameter; because a literal key is visible
in query plans, production keys belong in a secret store read on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHA512_BLOCK = 128
HASH_KEYS = ("vnp_SecureHash", "vnp_SecureHashType")


def _pads(secret: str) -> tuple[bytes, bytes]:
    key = secret.encode("utf-8")
    if len(key) > SHA512_BLOCK:
        import hashlib

        key = hashlib.sha512(key).digest()
    key = key.ljust(SHA512_BLOCK, b"\x00")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def hmac_sha512_hex(message: Column, secret: str) -> Column:
    """Lower-case hex HMAC-SHA512 of a string column (UTF-8), keyed by ``secret``."""
    ipad, opad = _pads(secret)
    inner = F.unhex(F.sha2(F.concat(F.lit(ipad), F.encode(message, "UTF-8")), 512))
    return F.sha2(F.concat(F.lit(opad), inner), 512)


def encode_value(v: Column) -> Column:
    """Percent-encode every UTF-8 byte except A-Z a-z 0-9 - _ . ! ~ * ' ( ),
    with space written as '+'. Java's URL encoder also escapes ! ~ ' ( ),
    so those escapes are undone."""
    enc = F.url_encode(v)
    for escaped, plain in (("%21", "!"), ("%7E", "~"), ("%27", "'"), ("%28", "("), ("%29", ")")):
        enc = F.replace(enc, F.lit(escaped), F.lit(plain))
    return enc


def parse_query(qs: Column) -> Column:
    """Parse 'k=v&k=v' into an array of (key, value) structs, decoding '+' and %XX.

    A part without '=' has an empty value; text that can't be decoded stays as it is."""
    parts = F.filter(F.split(qs, "&"), lambda p: p != F.lit(""))
    return F.transform(parts, _pair)


def _pair(p: Column) -> Column:
    pos = F.instr(p, "=")
    raw_k = F.when(pos > 0, F.substring_index(p, "=", 1)).otherwise(p)
    raw_v = F.when(pos > 0, p.substr(pos + 1, F.length(p))).otherwise(F.lit(""))
    return F.struct(F.coalesce(F.try_url_decode(raw_k), raw_k).alias("key"), F.coalesce(F.try_url_decode(raw_v), raw_v).alias("value"))


def canonical_pairs(pairs: Column) -> Column:
    """Drop the hash fields and sort the remaining pairs by key (byte order);
    pairs with equal keys keep their order."""
    kept = F.filter(pairs, lambda kv: ~kv["key"].isin(*HASH_KEYS))
    return F.array_sort(kept, lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0))


def join_pairs(sorted_pairs: Column) -> Column:
    """'k=encoded(v)' joined with '&'."""
    return F.array_join(
        F.transform(sorted_pairs, lambda kv: F.concat(kv["key"], F.lit("="), encode_value(kv["value"]))),
        "&",
    )


def param_value(pairs: Column, key: str) -> Column:
    """Value of the first pair with this key, or null."""
    hit = F.filter(pairs, lambda kv: kv["key"] == F.lit(key))
    return F.try_element_at(hit, F.lit(1))["value"]
