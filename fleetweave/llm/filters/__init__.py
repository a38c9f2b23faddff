"""Language, quality and domain filters for selecting training documents."""
