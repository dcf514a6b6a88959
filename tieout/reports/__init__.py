"""Accounting and audit reports built from the financial close."""
