"""DataFrame-to-DataFrame operators: graphs, triangles, colourings, frequencies, sketches."""
