"""DataFrame operators: page choice, grid and text extraction, bronze, silver, gold, quality rules and title aliases."""
