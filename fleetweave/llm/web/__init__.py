"""Processing of crawl archives and web pages."""
