"""DataFrame operators (``DataFrame -> DataFrame``) of the feed jobs."""
