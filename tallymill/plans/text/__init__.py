"""Text processing: decode fetched bytes of unknown encoding and search corpora for keywords."""
