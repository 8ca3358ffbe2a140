"""Business analytics: dashboard metrics and customer, delivery, review, seller and product analyses."""
