"""Column expressions built from Spark's own functions, so they stay JVM-side."""

from sheaf.functions.keys import hash_bucket
from sheaf.functions.text import python_pair_literal, python_str_literal, space_tokens

__all__ = ["hash_bucket", "python_pair_literal", "python_str_literal", "space_tokens"]
