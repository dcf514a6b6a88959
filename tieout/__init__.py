"""Month-end close on Spark: reconciles journals, unit packages and group exports into a single ledger."""

from tieout.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
