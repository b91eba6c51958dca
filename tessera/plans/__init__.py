"""The catalogue stages and the jobs built from them."""
