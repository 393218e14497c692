"""Silver layer: the flattened, typed queue and parks tables and their load strategies."""
