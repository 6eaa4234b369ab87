"""Models trained on minute bars. They are fitted with Spark ML and applied as plain column expressions."""
