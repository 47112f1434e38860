"""DataFrame-to-DataFrame operators: tokens, articles, mentions, market data and analyses."""
