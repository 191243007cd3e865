"""DataFrame-to-DataFrame operators: staging, marts, fare graph, search, insights, quality."""
