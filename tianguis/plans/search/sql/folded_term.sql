-- The typed term in upper case and without accents.
regexp_replace(translate(upper(actividad_to_search), 'ÁÉÍÓÚÜÑ', 'AEIOUUN'), '[\x{300}-\x{36F}]', '', 'g')
