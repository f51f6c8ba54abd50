"""Jobs: lazy lake tables, refreshes that write the layers, and the published queries."""
