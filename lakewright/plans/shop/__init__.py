"""Reports and models on the shop's star schema."""
