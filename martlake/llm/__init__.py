"""Text preparation for language-model training: tokens, secrets, licences, languages, duplicates, packing."""
