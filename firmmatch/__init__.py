"""firmmatch: import purchased company lists into a master company table without duplicates.

The library standardizes names, addresses, phones and websites, resolves brand aliases, finds
candidate pairs with blocking joins, scores them with Jaro-Winkler similarity and exact signals,
and gives every purchased record a verdict. From the verdicts it publishes a duplicate report,
a clean insert set and an upserted company dimension, with data-quality checks and an audit
trail, in one batch, file by file, or as a Structured Streaming file stream.

Every job is a DataFrame → DataFrame function; Spark plans and runs all of it.
"""

from firmmatch.config import MatchConfig, DEFAULT_CONFIG

__all__ = ["MatchConfig", "DEFAULT_CONFIG"]
