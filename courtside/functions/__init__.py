"""Column helpers (parsing, ratios, name keys, labels)."""

from courtside.functions import columns
