"""Reading and writing the panel's tables, API answers and landed CSV lines."""
