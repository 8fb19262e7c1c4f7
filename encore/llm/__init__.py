"""Training-data operators: packing, deduplication, archives, language, URL, quality and toxicity filters,
tokenizing and main-text extraction.  Nothing outside this subpackage imports it."""
