"""Text corpus preparation for language-model training: cleaning, search, mixing and packing."""
