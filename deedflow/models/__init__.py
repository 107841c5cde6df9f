"""Statistical models of prices, volumes and localities."""
