-- with: route_layouts
SELECT path, source, data_file FROM route_layouts WHERE action <> 'ignore'
