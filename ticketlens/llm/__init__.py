"""Operations for preparing text corpora: filtering, de-duplication, scoring, mixing, sharding, search."""
