"""Team strength ratings based on the full graph of results rather than five-match form."""
