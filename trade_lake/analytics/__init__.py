"""Analytics beyond the standard reports: trading partners, products, prices, brands and customs office workload."""
