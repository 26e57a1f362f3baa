-- DuckDB has no NFKC. Translating these full-width and half-width forms and then composing stands in for it.
SELECT string_agg(chr(code::INTEGER + 65248), '' ORDER BY code) || chr(12288)
        || '｡｢｣､･ｦｧｨｩｪｫｬｭｮｯｰｱｲｳｴｵｶｷｸｹｺｻｼｽｾｿﾀﾁﾂﾃﾄﾅﾆﾇﾈﾉﾊﾋﾌﾍﾎﾏﾐﾑﾒﾓﾔﾕﾖﾗﾘﾙﾚﾛﾜﾝﾞﾟ' AS variants,
    string_agg(chr(code::INTEGER), '' ORDER BY code) || ' '
        || '。「」、・ヲァィゥェォャュョッーアイウエオカキクケコサシスセソタチツテトナニヌネノハヒフヘホマミムメモヤユヨラリルレロワン'
        || chr(12441) || chr(12442) AS plain
FROM generate_series(33, 126) AS printable(code)
