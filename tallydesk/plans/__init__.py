"""The warehouse: staging views, dimensions, facts and marts, and the build that publishes them."""
