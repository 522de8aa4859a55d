SELECT * FROM content_versions
