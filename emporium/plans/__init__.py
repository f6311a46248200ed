"""The warehouse: cleaning into silver, gold marts, checks, analytics and refreshes."""
