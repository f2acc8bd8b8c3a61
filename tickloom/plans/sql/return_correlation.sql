SELECT symbol_a, symbol_b, hours, correlation FROM pair_correlations
