"""DataFrame transformations for the steps of the financial close. None of them references a storage path."""
