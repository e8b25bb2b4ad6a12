"""Table writing, merges and the refresh jobs built on the operators."""
