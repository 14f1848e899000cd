"""SQL expressions for hashing, normalising and percent-encoding strings."""

from scrubline.functions.sql import literal

# url_encode uses HTML form encoding, which differs from URL encoding in these three cases.
_URL_ENCODING_REPLACEMENTS = {"+": "%20", "*": "%2A", "%7E": "~"}


def digest(text: str) -> str:
    """Return the 32-byte SHA-256 hash of ``text``, for use as a join or grouping key."""
    return f"unhex(sha2({text}, 256))"


def normalise_text(text: str) -> str:
    """Trim spaces from ``text``, normalise it to Unicode NFC and convert it to lower case.

    Spark has no Unicode normalisation function, so this calls its bundled ICU library. The explicit
    collation makes lowercasing independent of the executor's locale.
    """
    nfc_expr = f"reflect('com.ibm.icu.text.Normalizer', 'compose', trim({text}), false)"
    non_ascii_expr = f"lower({nfc_expr} COLLATE UNICODE) COLLATE UTF8_BINARY"
    return f"IF(octet_length({text}) > length({text}), {non_ascii_expr}, lower(trim({text})))"


def percent_encode(text: str) -> str:
    """Encode each UTF-8 byte of ``text`` as ``%XX``, except ASCII letters, digits and ``-._~``."""
    encoded = f"url_encode({text})"
    for form_encoding, url_encoding in _URL_ENCODING_REPLACEMENTS.items():
        encoded = (
            f"replace({encoded}, {literal(form_encoding)}, {literal(url_encoding)})"
        )
    return encoded
