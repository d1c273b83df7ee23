"""Operations on large text corpora: deduplication, filtering, redaction, search and mixing."""
