"""DataFrame -> DataFrame operators over loan deliveries and tables."""
