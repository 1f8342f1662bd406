"""Cart analytics: the view-cart-purchase funnel, cart abandonment and purchase propensity."""
