"""Column expressions shared by the operators: the modular hash and line parsers."""

from trisketch.functions.hashing import PRIME, modular_hash, sign_hash
from trisketch.functions.parsing import int64_or_null, strip_line, edge_line_fields, item_line_fields

__all__ = [
    "PRIME",
    "modular_hash",
    "sign_hash",
    "int64_or_null",
    "strip_line",
    "edge_line_fields",
    "item_line_fields",
]
