"""Route network analysis: graph construction, connections, airport rankings and structure."""
