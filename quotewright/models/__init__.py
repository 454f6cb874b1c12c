"""Statistical models of prices and rules: fitting, saving and scoring."""
