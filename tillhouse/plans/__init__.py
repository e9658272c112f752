"""Business logic and refresh jobs for the bronze, silver and gold layers."""
