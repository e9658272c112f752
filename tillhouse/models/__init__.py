"""Models trained on purchase data. Each takes a training period and ignores purchases outside it."""
