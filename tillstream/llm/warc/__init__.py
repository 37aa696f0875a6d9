"""Web archive (WARC, ISO 28500) support: ``records``, ``files`` and ``derivatives`` of crawled responses."""
