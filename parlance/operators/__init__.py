"""DataFrame -> DataFrame jobs over the application's tables."""
