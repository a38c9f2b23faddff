"""DataFrame transformations that build a graph from log lines and maintain its history."""
